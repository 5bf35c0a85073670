SELECT download_id, Date, 'KVX' AS ticker, Open_KVX AS Open, High_KVX AS High, Low_KVX AS Low, Close_KVX AS Close, Volume_KVX AS Volume FROM wide_downloads WHERE Open_KVX IS NOT NULL OR High_KVX IS NOT NULL OR Low_KVX IS NOT NULL OR Close_KVX IS NOT NULL OR Volume_KVX IS NOT NULL
UNION ALL
SELECT download_id, Date, 'RBL' AS ticker, Open_RBL AS Open, High_RBL AS High, Low_RBL AS Low, Close_RBL AS Close, Volume_RBL AS Volume FROM wide_downloads WHERE Open_RBL IS NOT NULL OR High_RBL IS NOT NULL OR Low_RBL IS NOT NULL OR Close_RBL IS NOT NULL OR Volume_RBL IS NOT NULL
UNION ALL
SELECT download_id, Date, 'TQM' AS ticker, Open_TQM AS Open, High_TQM AS High, Low_TQM AS Low, Close_TQM AS Close, Volume_TQM AS Volume FROM wide_downloads WHERE Open_TQM IS NOT NULL OR High_TQM IS NOT NULL OR Low_TQM IS NOT NULL OR Close_TQM IS NOT NULL OR Volume_TQM IS NOT NULL
