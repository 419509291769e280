SELECT * FROM table_census
