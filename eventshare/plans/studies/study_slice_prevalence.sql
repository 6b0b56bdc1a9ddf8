SELECT * FROM study_means
