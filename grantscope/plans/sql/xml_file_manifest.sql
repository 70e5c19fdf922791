SELECT source, file_name AS handle FROM project_docs
