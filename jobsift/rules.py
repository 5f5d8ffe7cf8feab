"""Fixed values the extraction rules depend on.

They are data, not logic: change them here and every job follows.
"""

from __future__ import annotations

import datetime as dt

# Host of the job board whose listings are processed.
BOARD_HOST = "www.jobboard.example"
# Listing URL prefix; the job id follows it.
LISTING_URL_PREFIX = f"https://{BOARD_HOST}/jobs/view/"
# Search URL prefix used by request URLs.
SEARCH_URL_PREFIX = f"https://{BOARD_HOST}/jobs/search/?keywords="
# Marker of the board's redirect links (the target is in the url parameter).
REDIRECT_MARKER = "jobboard.example/redir/redirect"
# Marker of a board listing URL (not an external apply URL).
LISTING_MARKER = "jobboard.example/jobs/view"
# Text in an apply URL's authority that means the board's own login wall.
BOARD_DOMAIN = "jobboard.example"
# Value of the ``source`` field of published position records.
SOURCE_NAME = "jobboard"

# Card text lines containing any of these (case-sensitive) are badges, not
# fields: they are dropped before title / company / location are picked.
BADGE_MARKERS = [
    "Easy Apply",
    "Promoted",
    "Actively recruiting",
    "Be an early applicant",
    "1 week ago",
    "2 weeks ago",
    "days ago",
    "hours ago",
    "Viewed",
]

# Badge that marks an Easy Apply card (case-sensitive).
EASY_APPLY = "Easy Apply"
# Card text that marks a job already applied to (case-sensitive).
APPLIED_MARKER = "Applied"
# Result page text of an empty search page.
NO_RESULTS_MARKER = "No matching jobs found"

# Applicant-tracking-system domains: an apply URL whose authority contains one
# of these is classed ATS.  The first eleven are the public ATS vendors; the
# rest are the invented ATS hosts present in the captured data.
ATS_DOMAINS = [
    "greenhouse.io",
    "lever.co",
    "myworkdayjobs.com",
    "ashbyhq.com",
    "bamboohr.com",
    "smartrecruiters.com",
    "icims.com",
    "workable.com",
    "breezy.hr",
    "gohiresolutions.com",
    "taleo.net",
    "hireloop.example",
    "talentgrid.example",
    "recruitly.example",
    "workstream-ats.example",
    "pipeflow.example",
    "staffbase-ats.example",
]

# The five apply-URL classes.
URL_TYPE_EASY = "Easy Apply"
URL_TYPE_UNKNOWN = "Unknown"
URL_TYPE_ATS = "ATS"
URL_TYPE_LOGIN = "Board Login Required"
URL_TYPE_COMPANY = "Company Website"

# Recency labels and the request code each maps to (compared ignoring case).
TIMESPAN_CODES = {
    "24h": "r86400",
    "24 hours": "r86400",
    "1d": "r86400",
    "7d": "r604800",
    "7 days": "r604800",
    "1 week": "r604800",
}

# Profile-file defaults.
DEFAULT_RADIUS = 50
DEFAULT_LOCATION = "United States"
DEFAULT_TIMESPAN = "24h"
# Caps of a trial run, low enough to bind: accepted cards per search and per location.
TRIAL_SEARCH_CAP = 20
TRIAL_LOCATION_CAP = 10
DEFAULT_LOCATION_CAP = 999
DEFAULT_SEARCH_CAP = 9999
DEFAULT_BUCKETS = [5, 10, 25, 50, 100]
# Keywords of a feed record that names none.
DEFAULT_FEED_KEYWORDS = ["Software Engineer"]

# Words that drop a card anywhere in its text (case-insensitive substring).
DEFAULT_BLOCKLIST = ["intern"]
# Days an accepted job stays in history and suppresses repeats.
HISTORY_DAYS = 3
# Hours an application attempt blocks the same job.
APPLICATION_BLOCK_HOURS = 48

# Result paging: 25 cards per page, at most 1,000 results per search.
PAGE_SIZE = 25
MAX_RESULTS = 1000
# Fixed request parameters appended to every search URL.
SEARCH_URL_TAIL = "&sortBy=DD&origin=JOB_SEARCH_PAGE_LOCATION_AUTOCOMPLETE&refresh=true"

# Default evaluation times of the batch jobs.
DEFAULT_AS_OF = dt.datetime(2026, 4, 1, 0, 0, 0)
EXPIRY_AS_OF = dt.datetime(2026, 3, 20, 0, 0, 0)
APPLICATIONS_AS_OF = dt.datetime(2026, 3, 24, 0, 0, 0)
SCHEDULE_AS_OF = dt.datetime(2026, 3, 20, 0, 0, 0)
NEXT_RUN_AS_OF = dt.datetime(2026, 3, 31, 9, 30, 0)

# Size limit, in rows, under which a lookup side is broadcast after a check.
BROADCAST_MAX_ROWS = 200_000
# Rows per bulk request when publishing positions.
PUBLISH_CHUNK = 500
# Error summary and recent-error message lengths.
ERROR_SUMMARY_CHARS = 250
RECENT_ERROR_CHARS = 80
