SELECT * FROM vbp_performance
