-- The people dump with missing cells as null.
SELECT nullif(nullif(COLUMNS(*), '\N'), '') FROM name_basics
