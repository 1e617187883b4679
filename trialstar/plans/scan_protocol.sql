-- Three nested paths of the stored struct, one row per landed row.
SELECT ingest_date, run_id, page_no, pos,
  studies.protocolSection.identificationModule.nctId AS nct_id,
  studies.protocolSection.statusModule.overallStatus AS overall_status,
  studies.protocolSection.designModule.enrollmentInfo.count AS enrollment_count
FROM registry_pages
