SELECT year, form_number AS respondent, sent_at AS submitted_at, column_name,
       if(kind = 'text', value, NULL) AS text_value, if(kind = 'number', value, NULL)::DOUBLE AS number_value
FROM response_cells
WHERE kind <> 'stamp' AND value IS NOT NULL
