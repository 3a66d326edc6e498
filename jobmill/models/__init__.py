"""Models trained on job postings: salaries, categories, occupations and employer segments."""
