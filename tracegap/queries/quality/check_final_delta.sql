-- uses: compare_final_gap
SELECT * FROM compare_final_gap WHERE difference_seconds > 0.01
