{{resumed_totals}}
