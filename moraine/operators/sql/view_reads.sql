-- Each view definition with each other table that it mentions.
WITH pieces AS (
    SELECT script_path, unnest(regexp_split_to_array(sql_text, '(?i)CREATE (OR REPLACE )?VIEW ')[2:]) AS definition
    FROM view_scripts
), words AS (
    SELECT *, regexp_extract(definition, '^\s*(\w+\.\w+)', 1) AS target,
        unnest(regexp_extract_all(definition, '((bronze|silver|gold)\.)?[\pL\pN_]+')) AS source
    FROM pieces
)
FROM words WHERE regexp_full_match(source, '\w+\.\w+') AND target NOT IN ('', source)
