SELECT loc_num, date_forecast, month, shift_rows, shifted_curve,
       anchor * shifted_curve AS inflation_factor
FROM shifted_curves
