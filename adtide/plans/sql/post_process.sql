-- The shipped record hook passes every ad record through unchanged.
SELECT * FROM ads
