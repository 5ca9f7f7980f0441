"""Small end-to-end cases over hand-built change logs (ids, hosts and users are made up for the test)."""

import datetime as dt


from cloudtrace.functions.masking import masker_preset
from cloudtrace.plans import instances, machines_baremetal, machines_vm, publish

EPOCH = dt.datetime(2015, 9, 17)


def at(sec: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=sec)


def iso(sec: float) -> str:
    return at(sec).isoformat()


def test_instance_trace_golden(spark, change_log_dir):
    ins = [
        (1, "INSERT", at(0), {"uuid": "i1", "user_id": "u1", "project_id": "p1", "host": "h-inst", "node": "n1", "hostname": "vm1", "vcpus": 1, "memory_mb": 512, "root_gb": 1}),
        (2, "UPDATE", at(1), {"uuid": "i1", "user_id": "u1", "project_id": "p1", "host": "h-new", "node": "n1"}),
        (3, "INSERT", at(2), {"uuid": "i1", "user_id": "u1", "project_id": "p1", "host": "h-dup", "node": "n1"}),
        (4, "INSERT", at(3), {"uuid": "i2", "user_id": "admin", "project_id": "p1", "host": "h-inst", "node": "n2"}),
        (5, "INSERT", at(4), {"uuid": "i3", "user_id": None, "project_id": None, "host": None, "node": None}),
        (5, "INSERT", at(4), {"uuid": "i3", "user_id": None, "project_id": None, "host": None, "node": None}),
    ]
    acts = [
        (1, "INSERT", at(0), {"id": 1, "instance_uuid": "i1", "created_at": iso(0)}),
        (2, "INSERT", at(0), {"id": 2, "instance_uuid": "i2", "created_at": iso(0)}),
        (3, "INSERT", at(0), {"id": 3, "instance_uuid": "i3", "created_at": "0000-00-00 00:00:00"}),
    ]
    evs = [
        (1, "INSERT", at(10), {"action_id": 1, "event": "spawn", "start_time": iso(10), "finish_time": iso(12.5), "host": "h-ev"}),
        (2, "INSERT", at(10), {"action_id": 1, "event": "reboot", "start_time": None, "finish_time": iso(60), "host": ""}),
        (3, "INSERT", at(10), {"action_id": 1, "event": "stop", "start_time": iso(70), "finish_time": None, "host": "h-ev"}),
        (4, "INSERT", at(10), {"action_id": 2, "event": "spawn", "start_time": iso(5), "finish_time": iso(6), "host": "h-ev"}),
        (5, "INSERT", at(10), {"action_id": 3, "event": "spawn", "start_time": iso(-1), "finish_time": iso(1)}),
        (5, "INSERT", at(10), {"action_id": 3, "event": "spawn", "start_time": iso(-1), "finish_time": iso(1)}),
        (6, "INSERT", at(10), {"action_id": 3, "event": "late", "start_time": iso(1), "finish_time": "None"}),
    ]
    change_log_dir("audit_nova_instances", ins)
    change_log_dir("audit_nova_instance_actions", acts)
    d = change_log_dir("audit_nova_instance_actions_events", evs)
    none = masker_preset("none")
    for instance_type, hosts in (("vm", {"reboot": "h-inst", "spawn-i3": "", "spawn-i1": "h-ev"}),
                                 ("baremetal", {"reboot": "n1", "spawn-i3": "", "spawn-i1": "n1"})):
        tr = instances.instance_trace_audit(spark, d, instance_type, none)
        rows = tr.orderBy(*instances.instance_trace_order()).collect()
        got = [(r["INSTANCE_UUID"], r["EVENT"], r["START_SEC"], r["FINISH_SEC"], r["EVENT_DURATION"], r["USER_ID"], r["HOST_NAME (PHYSICAL)"]) for r in rows]
        assert got == [
            ("i1", "reboot", None, 60.0, None, "u1", hosts["reboot"]),
            ("i3", "spawn", -1.0, 1.0, 2.0, "", hosts["spawn-i3"]),
            ("i1", "spawn", 10.0, 12.5, 2.5, "u1", hosts["spawn-i1"]),
        ], instance_type


def test_vm_machine_trace_golden(spark, change_log_dir):
    services = [
        (1, "INSERT", iso(5), {"host": "c01-01", "binary": "nova-compute", "disabled": 0}),
        (2, "UPDATE", iso(25) + "Z", {"host": "c01-01", "binary": "nova-compute", "disabled": True}),
        (3, "UPDATE", iso(26).replace("T", " "), {"host": "c01-01", "binary": "nova-compute", "disabled": False}),
        (4, "UPDATE", iso(35) + "+00:00", {"host": "c01-01", "binary": "nova-compute", "disabled": 1}),
        (5, "UPDATE", iso(36), {"host": "c01-01", "binary": "nova-scheduler", "disabled": 0}),
    ]
    nodes = [
        (1, "INSERT", at(10), {"id": 1, "hypervisor_hostname": "c01-01", "host": "c01-01", "created_at": iso(10), "vcpus": 48}),
        (2, "UPDATE", at(30), {"id": 1, "hypervisor_hostname": "c01-01", "host": "c01-01", "created_at": iso(10), "vcpus": "40"}),
        (3, "DELETE", at(40), {"id": 1, "hypervisor_hostname": "c01-01", "host": "c01-01", "created_at": iso(10), "vcpus": 40}),
    ]
    change_log_dir("audit_nova_services", services, text_time=True)
    d = change_log_dir("audit_nova_compute_nodes", nodes)
    refined = machines_vm.refine_vm_events(spark, d)
    got = sorted((r["event_time"], r["event"], (r["properties"] or {}).get("vcpu_capability")) for r in refined.collect())
    assert got == [
        (at(10), "CREATE", "40"), (at(10), "UPDATE", "48"), (at(26), "ENABLE", "40"), (at(35), "DISABLE", "40"),
        (at(40), "DELETE", None), (at(40), "UPDATE", "40"),
    ]
    trace = publish.finish_machine_events(refined, masker_preset("none"), "rack")
    racks = {(r["EVENT"], r["EVENT_TIME_SEC"]): r["PROPERTIES"]["rack"] for r in trace.collect()}
    assert racks[("DELETE", 40.0)] is None
    assert racks[("CREATE", 10.0)] == "0"


def test_baremetal_machine_trace_golden(spark, change_log_dir):
    change_log_dir("audit_ironic_nodes", [
        (1, "INSERT", at(20), {"uuid": "n1", "maintenance": 0}),
        (2, "UPDATE", at(40), {"uuid": "n1", "maintenance": True}),
    ])
    change_log_dir("audit_blazar_computehosts", [(1, "INSERT", at(1), {"id": "h1", "hypervisor_hostname": "n1", "created_at": iso(10)})])
    change_log_dir("audit_blazar_resource_properties", [
        (1, "INSERT", at(0), {"id": "p1", "property_name": "node_type"}),
        (2, "INSERT", at(0), {"id": "p2", "property_name": "placement.rack"}),
        (3, "INSERT", at(0), {"id": "p3", "property_name": "unlisted"}),
    ])
    d = change_log_dir("audit_blazar_extra_capabilities", [
        (1, "INSERT", at(11), {"computehost_id": "h1", "property_id": "p1", "capability_value": "compute"}),
        (2, "INSERT", at(12), {"computehost_id": "h1", "property_id": "p2", "capability_value": "r2"}),
        (3, "UPDATE", at(30), {"computehost_id": "h1", "property_id": "p1", "capability_value": "gpu"}),
        (4, "INSERT", at(50), {"computehost_id": "h1", "property_id": "p3", "capability_value": "x"}),
    ])
    refined = machines_baremetal.refine_baremetal_events(spark, d)
    trace = publish.finish_machine_events(refined, masker_preset("none"), "placement.rack")
    got = sorted((r["EVENT_TIME_SEC"], r["EVENT"], r["PROPERTIES"].get("node_type"), r["PROPERTIES"].get("placement.rack")) for r in trace.collect())
    assert got == [(10.0, "CREATE", "gpu", "0"), (20.0, "ENABLE", "compute", None), (30.0, "UPDATE", "gpu", "0"), (40.0, "DISABLE", "compute", None)]
    rows = machines_baremetal.baremetal_capability_rows(spark, d).count()
    assert rows == 2 * 3  # two node versions x three allow-listed capability rows


def test_action_time_bounds(spark, change_log_dir):
    change_log_dir("audit_nova_instances", [(1, "INSERT", at(0), {"uuid": "i1", "user_id": "u", "project_id": "p"})])
    change_log_dir("audit_nova_instance_actions", [
        (1, "INSERT", at(0), {"id": 1, "instance_uuid": "i1", "created_at": iso(100)}),
        (2, "INSERT", at(0), {"id": 2, "instance_uuid": "i1", "created_at": iso(200)}),
        (3, "INSERT", at(0), {"id": 3, "instance_uuid": "i1", "created_at": "garbage"}),
    ])
    d = change_log_dir("audit_nova_instance_actions_events", [
        (i, "INSERT", at(0), {"action_id": i, "event": f"e{i}", "start_time": iso(1), "finish_time": iso(2)}) for i in (1, 2, 3)
    ])

    def events(start=None, end=None):
        return sorted(r["event"] for r in instances.finished_events(spark, d, start, end).collect())

    assert events() == ["e1", "e2", "e3"]
    assert events(start=at(150)) == ["e2"]
    assert events(end=iso(100)) == ["e1"]
    assert events(start=at(100), end=at(200)) == ["e1", "e2"]
