SELECT count(*) AS num_people
FROM people
WHERE regexp_full_match(zipcode, ' *0*78727 *')
