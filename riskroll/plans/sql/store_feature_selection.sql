-- Applicants projected onto the default selected features, then key and label.
SELECT EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, DAYS_BIRTH, DAYS_EMPLOYED, AMT_CREDIT, AMT_ANNUITY, SK_ID_CURR, TARGET
FROM application_train
