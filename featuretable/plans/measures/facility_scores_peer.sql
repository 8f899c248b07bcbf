SELECT ccn, avg(qm_z_state) AS qm_domain_z_state, avg(qm_z_us) AS qm_domain_z_us
FROM {measure_zscores_peer}
GROUP BY ccn
