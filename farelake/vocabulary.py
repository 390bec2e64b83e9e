"""Domain constants: site names, error types and run stop reasons."""

DEFAULT_SITE = "polled"
# Accessed over our own connection, so they can block us and the hourly rate limit applies.
DIRECT_SITES = ("polled", "oneway", "entity", "combo")
# Paid services that meter requests per API key.
METERED_SITES = ("relay1", "relay2", "rowset", "flat")

CAPTCHA_ERROR = "CaptchaError"
BOT_BLOCKED_ERROR = "BotBlockedError"
SOURCE_UNAVAILABLE_ERROR = "SourceUnavailableError"
TIMEOUT_ERROR = "SearchTimeoutError"
PAGINATION_ERROR = "PaginationError"
OTHER_ERROR = "ScraperError"
BLOCKING_ERRORS = (BOT_BLOCKED_ERROR, CAPTCHA_ERROR)

SUCCESSFUL_OUTCOMES = ("ok", "partial")
# Stop reasons meaning that a site blocked the run, as opposed to the run ending early on its own.
REFUSAL_REASONS = ("captcha", "breaker", "upstream-breaker")
# Placeholder in the run log's error_types for a planned shard that never reported.
NOT_RUN = "NotRun"
