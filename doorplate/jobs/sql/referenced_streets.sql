SELECT usrn, language, street_description, locality, town_name, end_date, last_update_date,
       EXISTS (SELECT 1 FROM lpi l WHERE l.usrn = d.usrn AND l.language = d.language) AS language_used
FROM street_descriptor d
WHERE usrn IN (SELECT usrn FROM lpi)
