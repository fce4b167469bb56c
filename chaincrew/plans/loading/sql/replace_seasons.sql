SELECT * EXCLUDE (fetched_at, version)
FROM play_versions
QUALIFY version = max(version) OVER (PARTITION BY season)
