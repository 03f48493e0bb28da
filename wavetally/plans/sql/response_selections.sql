SELECT year, respondent, list_name, choice FROM ticked_choices JOIN common_responses USING (row_id, year)
