SELECT address_id, user_id,
       array_to_string(list_transform(string_split(regexp_replace(trim(province, ' ' || chr(9) || chr(13) || chr(10)), '\s+', ' ', 'g'), ' '),
                                      lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS province,
       array_to_string(list_transform(string_split(regexp_replace(trim(city, ' ' || chr(9) || chr(13) || chr(10)), '\s+', ' ', 'g'), ' '),
                                      lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS city,
       trim(postal_code, ' ' || chr(9) || chr(13) || chr(10)) AS postal_code,
       full_address
FROM user_addresses
