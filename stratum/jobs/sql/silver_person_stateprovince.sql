-- States and provinces with their real names.
SELECT stateprovinceid, stateprovincecode, countryregioncode, name, territoryid, rowguid, modifieddate, strftime(modifieddate, '%Y-%m') AS month_key
FROM person_stateprovince
