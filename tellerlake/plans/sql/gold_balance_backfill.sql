SELECT * FROM end_of_day_balances
