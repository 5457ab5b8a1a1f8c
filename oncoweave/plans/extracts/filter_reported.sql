SELECT * FROM copy_number_calls WHERE reported
