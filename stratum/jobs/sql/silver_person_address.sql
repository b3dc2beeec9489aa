-- Addresses projected to id, state, first line, city and postal code.
SELECT addressid, stateprovinceid, addressline1, city, postalcode, rowguid, modifieddate, strftime(modifieddate, '%Y-%m') AS month_key
FROM person_address
