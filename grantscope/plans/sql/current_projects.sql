SELECT * FROM newest_projects
