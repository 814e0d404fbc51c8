-- buyers with their names as they are compared, and whether each is a company's for the name
-- rules and for the classification.
SELECT *, upper(rtrim(first_name, ' ')) AS given, upper(rtrim(surname, ' ')) AS family,
       list_transform([given, family], lambda name: regexp_matches(name,
           '^(COOPERATIVA|BANCO|BBVA|CONSULTORES|TRANSPORTES|SUPERTIENDAS|DROGUERIAS|LEASING'
           || '|TECNOLOGIA|INVERSORA)| (S\.A\.|SAS|S\.A\.S|S\.A\.S\.|S A|LTDA)$')) AS company,
       company[1] OR given LIKE '% S.A' AS given_is_company,
       company[2] OR family LIKE '% S.A' AS family_is_company,
       company[1] OR company[2] OR given LIKE '% SA' OR family LIKE '% SA' AS classed_as_company
FROM buyers
