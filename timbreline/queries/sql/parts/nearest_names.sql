-- The credits that a table named listed_names lacks, with their nearest name in it.
-- DuckDB measures edit distance in bytes, so both names are first respelt with one byte per character.
WITH known AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(instrument_name), '^ +| +$', '', 'g'), '(?s).') AS name_letters
    FROM listed_names),
unknown AS (
    SELECT instrument AS credit_name, count(*) AS recordings,
           regexp_extract_all(regexp_replace(lower(instrument), '^ +| +$', '', 'g'), '(?s).') AS letters
    FROM (${parts/credits}) WHERE instrument NOT IN (SELECT instrument_name FROM known) GROUP BY instrument),
compared AS (
    SELECT credit_name, instrument_name, catalog_rank,
           levenshtein(coalesce(array_to_string([chr(list_position(letters, c)) FOR c IN letters], ''), ''),
                       coalesce(array_to_string([chr(coalesce(list_position(letters, c), 127))
                                                 FOR c IN name_letters], ''), '')) AS edits
    FROM unknown JOIN known ON abs(len(letters) - len(name_letters)) <= 2)
SELECT credit_name, recordings, instrument_name AS matched_name, CAST(edits AS INTEGER) AS distance
FROM unknown
LEFT JOIN (SELECT * FROM compared WHERE edits <= 2
           QUALIFY row_number() OVER (PARTITION BY credit_name ORDER BY edits, catalog_rank) = 1) USING (credit_name)
