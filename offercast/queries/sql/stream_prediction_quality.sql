SELECT * FROM confusion_matrix
