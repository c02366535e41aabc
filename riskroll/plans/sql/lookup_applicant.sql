-- Every application row (the lookup with id -1).
SELECT * FROM application_train
