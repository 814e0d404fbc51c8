WITH files AS (
    SELECT file_name,
           string_split(max(nullif(bare, '')) FILTER (line_no = 1), ';') AS names,
           count(*) FILTER (line_no > 1 AND bare <> '') AS data_lines,
           ['SDI_VHCL.VIN', 'SDI_VHCL.VHCL_TYP_CD', 'SDI_VHCL.LAST_UPDATE_DATE',
            'SDI_VHCL.VLD_FRM_DT', 'SDI_VHCL.DLVRY_DT', 'SDI_VHCL.DLVRY_DLR_CD',
            'SDI_VHCL.SLLNG_DLR_CD', 'SDI_PRTY.PHN_NMBR_1', 'SDI_PRTY.PHN_NMBR_2',
            'SDI_PRTY.CMMNCTN_AGRMNT_EML_REN', 'SDI_PRTY.CMMNCTN_AGRMNT_PST_REN',
            'SDI_PRTY.CMMNCTN_AGRMNT_PHN_REN', 'SDI_PRTY.CMMNCTN_AGRMNT_SMS_REN',
            'SDI_PRTY.SRVY_AGRMNT', 'SDI_PRTY.SRVY_AGRMNT_DATE'] AS required
    FROM {{bare_lines}}
    GROUP BY file_name
), compared AS (
    SELECT *,
           CASE WHEN names IS NULL THEN []
                ELSE list_sort(list_filter(required, lambda n: NOT list_contains(names, n)))
           END AS missing_names,
           coalesce(list_sort(list_distinct(list_filter(names, lambda n:
               NOT list_contains(required, n) AND n <> 'SDI_VHCL.RMRKS'))), []) AS extra_names
    FROM files
)
SELECT file_name,
       CASE WHEN names IS NULL THEN 'empty'
            WHEN len(missing_names) > 0 THEN 'missing_columns'
            WHEN list_unique(names) < len(names) THEN 'repeated_columns'
            WHEN data_lines = 0 THEN 'header_only'
            ELSE 'ok' END AS verdict,
       data_lines, missing_names, extra_names
FROM compared
