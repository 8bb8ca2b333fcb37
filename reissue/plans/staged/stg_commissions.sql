SELECT * FROM staged_commissions(raw_commissions)
