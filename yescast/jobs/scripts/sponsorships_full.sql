-- A frozen copy of the whole sponsorship log, repeated rows included.
SELECT *
FROM sponsorships;
