-- Country regions, all columns.
SELECT *, strftime(modifieddate, '%Y-%m') AS month_key FROM person_countryregion
