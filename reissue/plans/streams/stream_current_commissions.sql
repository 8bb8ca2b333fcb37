SELECT * FROM current_of(raw_commissions)
