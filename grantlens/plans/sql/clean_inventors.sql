SELECT inventor_id, name, country, city, state, gender_code FROM inventors
