SELECT year, respondent, has_analytics_title, has_analytics_title_only FROM harmonised_responses
