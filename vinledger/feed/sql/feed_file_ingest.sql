WITH records AS (
    SELECT *, list_transform(cells, lambda v:
        CASE WHEN list_contains(['NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None'], v) THEN ''
             ELSE v END) AS f
    FROM {{judged_lines}}
    WHERE reason IS NULL
)
SELECT file_name, line_no,
       f[list_position(names, 'SDI_VHCL.VIN')] AS vin,
       f[list_position(names, 'SDI_VHCL.VHCL_TYP_CD')] AS vehicle_type,
       f[list_position(names, 'SDI_VHCL.LAST_UPDATE_DATE')] AS last_update,
       f[list_position(names, 'SDI_VHCL.VLD_FRM_DT')] AS valid_from,
       f[list_position(names, 'SDI_VHCL.DLVRY_DT')] AS delivery_date,
       f[list_position(names, 'SDI_VHCL.DLVRY_DLR_CD')] AS delivery_dealer,
       f[list_position(names, 'SDI_VHCL.SLLNG_DLR_CD')] AS selling_dealer,
       f[list_position(names, 'SDI_PRTY.PHN_NMBR_1')] AS phone1,
       f[list_position(names, 'SDI_PRTY.PHN_NMBR_2')] AS phone2,
       f[list_position(names, 'SDI_PRTY.CMMNCTN_AGRMNT_EML_REN')] AS email_ok,
       f[list_position(names, 'SDI_PRTY.CMMNCTN_AGRMNT_PST_REN')] AS post_ok,
       f[list_position(names, 'SDI_PRTY.CMMNCTN_AGRMNT_PHN_REN')] AS phone_ok,
       f[list_position(names, 'SDI_PRTY.CMMNCTN_AGRMNT_SMS_REN')] AS sms_ok,
       f[list_position(names, 'SDI_PRTY.SRVY_AGRMNT')] AS survey_ok,
       f[list_position(names, 'SDI_PRTY.SRVY_AGRMNT_DATE')] AS survey_date,
       coalesce(f[list_position(names, 'SDI_VHCL.RMRKS')], '') AS remarks,
       list_sort(list_transform(extra_names, lambda n: n || '=' || f[list_position(names, n)]))
           AS extras,
       0 AS state
FROM records
