-- uses: _training
SELECT split, COUNT(*) AS n_rows, round(AVG(label), 3) AS y_rate FROM rows GROUP BY split
