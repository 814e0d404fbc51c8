-- The listed cities of listed departments.
SELECT c.code AS city_code, d.code AS department_code, d.label AS department
FROM code_lists c JOIN code_lists d ON d.kind = 'department' AND d.code = c.parent_code
WHERE c.kind = 'city'
