-- The rows of `sales`, which the enclosing statement defines, that are sold under a commercial
-- code other than those kept out of the report.
SELECT * FROM sales
WHERE sold_on IS NOT NULL AND NOT list_contains([
    0, 10, 11, 15, 18, 19, 62, 101, 104, 105, 106, 107, 108, 109, 136, 139, 150, 158, 166, 207,
    260, 301, 302, 310, 402, 408, 410, 501, 502, 601, 801, 1101, 1201, 1202, 1401, 1501, 1601,
    1701, 1801, 2101, 3101, 4001, 4002, 5001, 5003, 7000, 9102, 9104, 9105, 9106, 9107, 9109,
    9110, 9201, 9207, 9208, 9209, 9304, 9306, 9308, 9309, 9404, 23500, 90100, 100026, 100038,
    100047, 100048, 100049, 100172, 100179, 100186, 100187, 100204, 100209, 100210, 100217,
    100221, 100252, 100253, 100255, 100256, 100257, 100269, 100281, 100323, 100353, 86200065,
    86200089, 86200688, 86200702, 86200707, 86200708, 86200727]::VARCHAR[], sale_code)
