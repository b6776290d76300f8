from saldoverk.cli import main

main()
