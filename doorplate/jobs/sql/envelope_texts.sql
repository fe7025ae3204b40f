SELECT uprn, udprn, postcode,
       trim(concat_ws(' ', department_name, organisation_name, sub_building_name, building_name,
                      building_number)) AS premises,
       [premises, dependent_thoroughfare, thoroughfare, double_dependent_locality,
        dependent_locality, post_town] AS english,
       [premises, welsh_dependent_thoroughfare, welsh_thoroughfare,
        welsh_double_dependent_locality, welsh_dependent_locality, welsh_post_town] AS welsh,
       [if(welsh[i] <> '', welsh[i], english[i]) FOR i IN range(1, 7)] AS preferring_welsh,
       trim(concat(array_to_string([x FOR x IN english IF x <> ''], ' '))) AS english_text,
       trim(concat(array_to_string([x FOR x IN preferring_welsh IF x <> ''], ' '))) AS welsh_text
FROM delivery_point
WHERE uprn IS NOT NULL AND postcode IS NOT NULL
