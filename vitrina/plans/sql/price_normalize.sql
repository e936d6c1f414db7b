-- Price text to number: first digit run with dots and commas, separators removed.
WITH t AS (SELECT DISTINCT other_price_text AS price_text FROM related_links)
SELECT price_text,
       TRY_CAST(nullif(regexp_replace(regexp_extract(price_text, '([0-9][0-9.,]*)', 1), '[.,]', '', 'g'), '') AS DOUBLE)
         AS price
FROM t
