SELECT true AS is_header,
    'N° Identificación;Nombre Cliente;Apellido Cliente;Correo Extranet;Vin;Tipo Servicio;'
    || 'Código BIR;Concesionario;Fecha de entrega Extranet;Razón;Acuerdo Email;Acuerdo Cod Postal;'
    || 'Acuerto Telefono;Acuerto SMS;Tipo Persona;Describción Política;Fecha de entrega DDA;'
    || 'Entrega_dda;Cambio HO' AS record_text
UNION ALL
SELECT false, array_to_string(list_transform(
    [doc_number, first_name, surname, email, vin, service, dealer_code, showroom_name,
     handed_over_on::VARCHAR, reason, email_ok, post_ok, phone_ok, sms_ok, client_type, policy,
     delivered_on, status, consent_changed],
    lambda v: CASE WHEN regexp_matches(v, '[;"\r\n]') THEN '"' || replace(v, '"', '""') || '"'
                   ELSE coalesce(v, '') END), ';')
FROM {{change_report}}
