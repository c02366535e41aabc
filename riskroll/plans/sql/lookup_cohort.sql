-- Applicants with CODE_GENDER 'F' and NAME_FAMILY_STATUS 'Married', exact match.
SELECT * FROM application_train WHERE CODE_GENDER = 'F' AND NAME_FAMILY_STATUS = 'Married'
