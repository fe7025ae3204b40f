SELECT l.*,
       coalesce(own.street_description, other.street_description) AS street_description,
       coalesce(own.locality, other.locality) AS locality,
       coalesce(own.town_name, other.town_name) AS town_name
FROM lpi l
LEFT JOIN best_street_by_language own ON own.usrn = l.usrn AND own.language = l.language
LEFT JOIN best_street_any other ON other.usrn = l.usrn
