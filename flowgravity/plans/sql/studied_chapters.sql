-- The chapters of the Harmonized System that the study covers.
SELECT unnest(['26', '27', '29', '30', '38', '39', '40', '61', '62', '71',
               '72', '73', '76', '84', '85', '87', '88', '90', '94']) AS chapter
