from churnwise.cli import main

main()
