SELECT lpi_key, uprn, usrn, language, street_description, locality, town_name
FROM addresses_with_street
