SELECT DISTINCT category, avg FROM winners
