"""Single-rule reports against reference SQL over the shared tables."""

import os

import pytest

from tests.compare import assert_same
from tripwire.jobs import windows

CASES = [
    (windows.rule_filter, windows.RULE_FILTER_SQL),
    (windows.dynamic_key, windows.DYNAMIC_KEY_SQL),
    (windows.unknown_country_alerts, windows.UNKNOWN_COUNTRY_SQL),
    (windows.web_attack_payload_alerts, windows.WEB_ATTACK_SQL),
    (windows.anchored_window, windows.ANCHORED_WINDOW_SQL),
    (windows.brute_force_burst_count, windows.BRUTE_FORCE_BURST_SQL),
    (windows.port_scan_windows, windows.PORT_SCAN_WINDOWS_SQL),
    (windows.login_failure_windows, windows.LOGIN_FAILURE_WINDOWS_SQL),
    (windows.severity_escalation_windows, windows.SEVERITY_ESCALATION_SQL),
    (windows.exfil_volume_windows, windows.EXFIL_VOLUME_SQL),
    (windows.dns_tunnel_windows, windows.DNS_TUNNEL_SQL),
    (windows.denial_ratio_windows, windows.DENIAL_RATIO_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    base = os.path.join(data_dir, folder)
    assert_same(job(spark, base), base, sql)
