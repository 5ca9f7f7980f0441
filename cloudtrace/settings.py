"""Settings shared by the trace jobs.

Every value here becomes a literal in a Spark plan; none is read from the environment.
"""

from __future__ import annotations

from dataclasses import dataclass

# The bare-metal capability names kept in the machine trace by default.
BAREMETAL_PROPERTIES = (
    "node_type",
    "placement.rack",
    "architecture.platform_type",
    "main_memory.ram_size",
    "architecture.smt_size",
    "architecture.smp_size",
    "storage_devices.0.size",
)

# Nova cell databases read by the relational extractor.
NOVA_CELLS = ("nova", "nova_cell0")

# Binary name of the service that runs on a hypervisor.
COMPUTE_BINARY = "nova-compute"


@dataclass(frozen=True)
class TraceSettings:
    """Parameters of a trace run.

    epoch
        Wall-clock origin of the ``*_SEC`` columns (naive, ISO text).
    rack_regex, rack_group
        A hypervisor's rack is this group of the first match of the regex in its name;
        ``UNKNOWN`` when nothing matches.
    baremetal_properties
        Capability names carried into bare-metal machine events.
    history_slice_seconds
        Width, in seconds, of the time slices used to split one host's history across tasks
        (see ``cloudtrace.operators.history``); a day by default.
    """

    epoch: str = "2015-09-17T00:00:00"
    cells: tuple[str, ...] = NOVA_CELLS
    baremetal_properties: tuple[str, ...] = BAREMETAL_PROPERTIES
    baremetal_rack_property: str = "placement.rack"
    vm_rack_property: str = "rack"
    rack_regex: str = r"(\w\d{2})-(\d{2})"
    rack_group: int = 1
    history_slice_seconds: int = 86_400

    def rack_property(self, instance_type: str) -> str:
        """The property replaced by its rank: ``rack`` for hypervisors, the configured key for bare metal."""
        if instance_type == "vm":
            return self.vm_rack_property
        if instance_type == "baremetal":
            return self.baremetal_rack_property
        raise ValueError(f"unknown instance type {instance_type!r}; expected 'vm' or 'baremetal'")


DEFAULT_SETTINGS = TraceSettings()
