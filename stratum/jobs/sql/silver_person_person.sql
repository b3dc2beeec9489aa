-- Persons projected to id, type and names as stored.
SELECT businessentityid, persontype, firstname, lastname, rowguid, modifieddate, strftime(modifieddate, '%Y-%m') AS month_key
FROM person_person
