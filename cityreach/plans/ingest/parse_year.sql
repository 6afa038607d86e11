SELECT tag_value AS year_text, count(*) AS uses, year AS parsed_year FROM ${tag_years} GROUP BY tag_value, year
