-- Every filled measure cell of a named row, with the parts of its column name.
SELECT row_no, feuille, nom_site AS site_name, string_split(header, '_') AS parts, hectares
FROM (
    UNPIVOT (SELECT row_number() OVER () AS row_no, * FROM algae_sheets WHERE nom_site IS NOT NULL)
    ON COLUMNS('^(sf|cumul|max)_') INTO NAME header VALUE hectares
)
