-- A smoke test of the build: any ten rows of the sponsorship log.
SELECT *
FROM sponsorships
LIMIT 10;
