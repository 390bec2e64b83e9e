SELECT run_date, run_id, shard,
       CASE WHEN stopped IN ('captcha', 'breaker') THEN stopped WHEN bot_blocked > 0 THEN 'bot_pages' END AS reason,
       searches, succeeded, failed, skipped, bot_blocked,
       format('Collection was refused ({}): {} of {} searches succeeded, {} blocked.',
              reason, succeeded, searches, bot_blocked) AS message
FROM {{numeric_run_log}}
WHERE reason IS NOT NULL
