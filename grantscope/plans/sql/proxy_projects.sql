SELECT DISTINCT proj_rcn FROM curated WHERE d_uni_acro IN ('HBU', 'TLU')
