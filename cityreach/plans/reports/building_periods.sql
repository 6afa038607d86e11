-- Every building with its age period.
SELECT *, CASE WHEN year_built IS NULL OR isnan(year_built) OR year_built = 0 THEN 'Unknown'
               WHEN year_built >= 2010 THEN '2010-present'
               WHEN year_built >= 2000 THEN '2000-2009'
               WHEN year_built >= 1990 THEN '1990-1999'
               WHEN year_built >= 1970 THEN '1970-1989'
               WHEN year_built >= 1945 THEN '1945-1969'
               WHEN year_built >= 1900 THEN '1900-1944'
               WHEN year_built >= 1850 THEN '1850-1899'
               WHEN year_built >= 1800 THEN '1800-1849'
               ELSE 'Pre-1800' END AS age_period
FROM buildings
