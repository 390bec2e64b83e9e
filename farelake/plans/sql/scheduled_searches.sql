-- The searches due under the schedule's own tiers on the days of a relation named search_days.
SELECT * EXCLUDE (level_no, level_name) FROM {{searches_by_level}} WHERE level_no = -1
