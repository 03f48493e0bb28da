SELECT year, employment_status, if(employment_status IS NULL, 0, count(*)) AS respondants
FROM common_responses
GROUP BY year, employment_status
