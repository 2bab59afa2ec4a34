-- Each lookup record of a live product once.
-- uses: seen_versions
SELECT DISTINCT * FROM seen_versions WHERE tags IS NOT NULL
