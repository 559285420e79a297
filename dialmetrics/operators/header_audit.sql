-- Unknown non-blank header cells of each registry export.
WITH a AS (
    SELECT source, list_sort(list_distinct(list_filter(header, lambda x: x <> '' AND NOT list_contains(
        ['pr', 'SSH', 'Password', 'DynaPortal URL', 'Vici URL', 'Vici Admin User', 'Pass', 'Server IP',
         'Signalmash', 'Tiltx', 'Ionos', 'Ovh', 'Namecheap', 'Mysql', 'Changed', 'Dynoportal',
         'Activate Report', 'Live Date'], x)))) AS unknown
    FROM sheet_headers
)
SELECT source, unknown, CASE WHEN unknown IS NULL THEN NULL ELSE len(unknown) = 0 END AS valid FROM a
