-- One factor per species and fire type from the data lines, fire types in header order.
WITH header AS (
    SELECT string_split_regex(trim(line), '\s+') AS tokens FROM factor_lines WHERE line_no = 16
),
data AS (
    SELECT string_split_regex(trim(line), '\s+') AS tokens FROM factor_lines
    WHERE trim(line) != '' AND NOT starts_with(ltrim(line), '#')
),
ef AS (
    SELECT tokens[1] AS em, unnest((SELECT tokens[3:] FROM header)) AS sector,
           CAST(unnest(tokens[2:]) AS DOUBLE) AS factor
    FROM data
)
SELECT em, sector, factor FROM ef
