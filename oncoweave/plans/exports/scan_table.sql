SELECT * FROM receptor_results
