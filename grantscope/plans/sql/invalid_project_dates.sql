SELECT proj_rcn, framework, start_date, end_date FROM newest_projects WHERE end_date < start_date
