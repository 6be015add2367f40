WITH RECURSIVE counted AS (
    SELECT lower(trim(ocr_vendor_name, ' ')) AS spelling, count(*) AS line_rows
    FROM (SELECT DISTINCT * FROM receipt_lines) GROUP BY 1 HAVING spelling <> ''
), spellings AS (
    SELECT *, array_to_string(list_transform(string_split(spelling, ' '),
        lambda word: if(regexp_matches(word, '[a-z]'), translate(word, '0158', 'oisb'), word)), '') AS form
    FROM counted
), forms AS (
    SELECT form, regexp_replace(form, '[^0-9]', '', 'g') AS digits, sum(line_rows) AS weight,
        last(spelling ORDER BY line_rows, spelling) AS store
    FROM spellings GROUP BY form
), misreadings AS (
    SELECT rare.form, last(usual.form ORDER BY usual.weight, usual.form) AS meant
    FROM forms rare JOIN forms usual ON rare.digits = usual.digits AND usual.weight >= 10 * rare.weight
    WHERE list_bool_or(list_transform(range(1, greatest(length(rare.form), length(usual.form)) + 1), lambda cut:
        list_has_any([rare.form, rare.form[:cut - 1] || rare.form[cut + 1:]],
            [usual.form, usual.form[:cut - 1] || usual.form[cut + 1:]])))
    GROUP BY 1
), paths AS (
    SELECT form AS origin, form FROM forms UNION ALL SELECT origin, meant FROM paths JOIN misreadings USING (form)
)
SELECT spelling, store, line_rows, (sum(line_rows) OVER (PARTITION BY store))::BIGINT AS store_rows
FROM (FROM paths ANTI JOIN misreadings USING (form) JOIN forms USING (form)) ends
JOIN spellings ON spellings.form = origin
